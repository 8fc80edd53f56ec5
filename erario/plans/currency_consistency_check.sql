-- Movements whose national amount disagrees with amount and exchange rate.
WITH r AS (
    SELECT *, CASE WHEN MONEDA = '1' THEN CAST(MONTO AS DECIMAL(38, 2))
                   ELSE CAST(round(MONTO * TIPO_CAMBI, 2) AS DECIMAL(38, 2)) END AS expected
    FROM expediente_secuencia
    WHERE MONTO IS NOT NULL AND MONTO_NACI IS NOT NULL AND TIPO_CAMBI IS NOT NULL
)
SELECT ANO_EJE, SEC_EJEC, EXPEDIENTE, CICLO, FASE, SECUENCIA, CORRELATIV, MONEDA, MONTO,
       TIPO_CAMBI, MONTO_NACI, expected
FROM r WHERE abs(MONTO_NACI - expected) > 0.01
