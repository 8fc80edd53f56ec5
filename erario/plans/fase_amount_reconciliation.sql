-- Spending phases whose amount differs from the sum of their current movements.
WITH @current_movements:MONTO_NACI@,
p AS (
    SELECT ANO_EJE, SEC_EJEC, EXPEDIENTE, CICLO, FASE, SECUENCIA, SUM(MONTO_NACI) AS phase_amount
    FROM (SELECT DISTINCT * FROM expediente_fase) d GROUP BY ALL
), m AS (
    SELECT ANO_EJE, SEC_EJEC, EXPEDIENTE, CICLO, FASE, SECUENCIA, SUM(MONTO_NACI) AS movement_amount
    FROM cur GROUP BY ALL
), j AS (
    SELECT COALESCE(p.ANO_EJE, m.ANO_EJE) AS ano_eje, COALESCE(p.SEC_EJEC, m.SEC_EJEC) AS sec_ejec,
           COALESCE(p.EXPEDIENTE, m.EXPEDIENTE) AS expediente, COALESCE(p.CICLO, m.CICLO) AS ciclo,
           COALESCE(p.FASE, m.FASE) AS fase, COALESCE(p.SECUENCIA, m.SECUENCIA) AS secuencia,
           p.phase_amount, m.movement_amount,
           p.ANO_EJE IS NOT NULL AS has_p, m.ANO_EJE IS NOT NULL AS has_m
    FROM p FULL OUTER JOIN m USING (ANO_EJE, SEC_EJEC, EXPEDIENTE, CICLO, FASE, SECUENCIA)
)
SELECT ano_eje, sec_ejec, expediente, ciclo, fase, secuencia,
       CAST(phase_amount AS DECIMAL(29, 2)) AS phase_amount,
       CAST(movement_amount AS DECIMAL(29, 2)) AS movement_amount,
       CAST(COALESCE(phase_amount, 0) - COALESCE(movement_amount, 0) AS DECIMAL(30, 2)) AS difference
FROM j
WHERE NOT has_p OR NOT has_m OR phase_amount IS DISTINCT FROM movement_amount
