-- Distinct suppliers per fiscal year and unit (null and token RUC values left out).
SELECT ANO_EJE AS ano_eje, SEC_EJEC AS sec_ejec, CAST(COUNT(DISTINCT RUC) AS DOUBLE) AS suppliers
FROM expediente_fase
WHERE RUC IS NOT NULL AND RUC NOT IN ('', 'None', '\N')
GROUP BY 1, 2
