-- Rows and amount per fiscal year of the staged spending movements.
SELECT ANO_EJE AS ano_eje, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(SUM(MONTO_NACI) AS DECIMAL(29, 2)) AS monto
FROM expediente_secuencia
WHERE regexp_full_match(ANO_EJE, '[0-9]{4}')
GROUP BY 1
