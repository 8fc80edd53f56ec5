-- Spending movements that fail validation, with the first failed rule.
WITH n AS (
    SELECT ANO_EJE, SEC_EJEC, EXPEDIENTE, CICLO, FASE, SECUENCIA, CORRELATIV,
           CASE WHEN NUM_RECORD IN ('', 'None', '\N') THEN NULL ELSE NUM_RECORD END AS num_record,
           MONTO_NACI
    FROM expediente_secuencia
), r AS (
    SELECT *, CASE
        WHEN ANO_EJE IS NULL OR SEC_EJEC IS NULL OR EXPEDIENTE IS NULL OR CICLO IS NULL
             OR FASE IS NULL OR SECUENCIA IS NULL OR CORRELATIV IS NULL
             OR ANO_EJE IN ('', 'None', '\N') OR SEC_EJEC IN ('', 'None', '\N')
             OR EXPEDIENTE IN ('', 'None', '\N') OR CICLO IN ('', 'None', '\N')
             OR FASE IN ('', 'None', '\N') OR SECUENCIA IN ('', 'None', '\N')
             OR CORRELATIV IN ('', 'None', '\N') THEN 'key'
        WHEN NOT regexp_full_match(ANO_EJE, '[0-9]{4}') THEN 'year'
        WHEN MONTO_NACI IS NULL THEN 'amount' END AS reason
    FROM n
)
SELECT CASE WHEN ANO_EJE IN ('', 'None', '\N') THEN NULL ELSE ANO_EJE END AS ANO_EJE,
       CASE WHEN SEC_EJEC IN ('', 'None', '\N') THEN NULL ELSE SEC_EJEC END AS SEC_EJEC,
       CASE WHEN EXPEDIENTE IN ('', 'None', '\N') THEN NULL ELSE EXPEDIENTE END AS EXPEDIENTE,
       CASE WHEN CICLO IN ('', 'None', '\N') THEN NULL ELSE CICLO END AS CICLO,
       CASE WHEN FASE IN ('', 'None', '\N') THEN NULL ELSE FASE END AS FASE,
       CASE WHEN SECUENCIA IN ('', 'None', '\N') THEN NULL ELSE SECUENCIA END AS SECUENCIA,
       CASE WHEN CORRELATIV IN ('', 'None', '\N') THEN NULL ELSE CORRELATIV END AS CORRELATIV,
       num_record, reason
FROM r WHERE reason IS NOT NULL
