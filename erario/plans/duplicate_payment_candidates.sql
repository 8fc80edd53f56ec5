-- Payments to one supplier of one amount within a week, in different spending files.
WITH @current_movements:FECHA_DOC@,
sup AS (
    SELECT DISTINCT ANO_EJE, SEC_EJEC, EXPEDIENTE, CICLO, FASE, SECUENCIA, RUC
    FROM expediente_fase WHERE RUC IS NOT NULL
), pay AS (
    SELECT s.RUC, m.MONTO_NACI, m.ANO_EJE, m.SEC_EJEC, m.EXPEDIENTE, m.FECHA_DOC,
           concat_ws('|', m.ANO_EJE, m.SEC_EJEC, m.EXPEDIENTE, m.CICLO, m.FASE, m.SECUENCIA,
                     m.CORRELATIV) AS id
    FROM cur m JOIN sup s USING (ANO_EJE, SEC_EJEC, EXPEDIENTE, CICLO, FASE, SECUENCIA)
    WHERE m.CICLO = 'G' AND m.FASE = 'G' AND m.MONTO_NACI IS NOT NULL AND m.FECHA_DOC IS NOT NULL
)
SELECT l.RUC AS ruc, CAST(l.MONTO_NACI AS DECIMAL(19, 2)) AS monto, l.id AS left_id,
       r.id AS right_id, CAST(abs(date_diff('day', l.FECHA_DOC, r.FECHA_DOC)) AS INTEGER) AS days
FROM pay l JOIN pay r
  ON l.RUC = r.RUC AND l.MONTO_NACI = r.MONTO_NACI AND l.id < r.id
 AND abs(date_diff('day', l.FECHA_DOC, r.FECHA_DOC)) <= 7
 AND NOT (l.ANO_EJE = r.ANO_EJE AND l.SEC_EJEC = r.SEC_EJEC AND l.EXPEDIENTE = r.EXPEDIENTE)
