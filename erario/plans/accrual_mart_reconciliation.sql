-- Accrued lines by what becomes of them in the accrued-spending mart.
WITH years AS (SELECT unnest(['2019', '2020', '2021', '2022', '2023', '2024', '2025']) AS y),
lines AS (
    SELECT row_number() OVER () AS id, ANO_EJE AS y, EXPEDIENTE AS e, SECUENCIA AS s, CORRELATIV AS c, MONTO_NACI AS monto,
           CASE WHEN ID_CLASIFI NOT IN ('', 'None', '\N') THEN ID_CLASIFI END AS code
    FROM expediente_meta WHERE CICLO = 'G' AND FASE = 'D' AND ANO_EJE IN (FROM years)
), moves AS (
    SELECT DISTINCT ANO_EJE AS y, SEC_EJEC, EXPEDIENTE AS e, SECUENCIA AS s, CORRELATIV AS c,
           CASE WHEN COD_DOC NOT IN ('', 'None', '\N') THEN COD_DOC END AS cod_doc,
           CASE WHEN NUM_DOC NOT IN ('', 'None', '\N') THEN NUM_DOC END AS num_doc, FECHA_AUTO,
           COALESCE(year(FECHA_MOD), CAST(ANO_EJE AS INTEGER)) = CAST(ANO_EJE AS INTEGER) AS timely
    FROM expediente_secuencia WHERE CICLO = 'G' AND FASE = 'D' AND ANO_EJE IN (FROM years)
), headers AS (
    SELECT DISTINCT ANO_EJE AS y, EXPEDIENTE AS e, COALESCE(CASE WHEN SEC_AREA NOT IN ('', 'None', '\N') THEN SEC_AREA END, '0000') AS area
    FROM expediente WHERE ANO_EJE IN (FROM years)
), phases AS (
    SELECT ANO_EJE AS y, EXPEDIENTE AS e, SECUENCIA AS s,
           COALESCE(CASE WHEN FUENTE_FIN NOT IN ('', 'None', '\N') THEN FUENTE_FIN END, '88') <> '88' AS budget,
           COALESCE(CERTIFICAD NOT IN ('', 'None', '\N'), FALSE) AS certified
    FROM expediente_fase WHERE ANO_EJE IN (FROM years)
), codes AS (SELECT DISTINCT cod_clasif, codigo_siaf FROM clasificador),
made AS (
    SELECT l.id, COUNT(*) AS n FROM lines l JOIN moves m USING (y, e, s, c) LEFT JOIN headers h USING (y, e) JOIN phases p USING (y, e, s)
    LEFT JOIN codes k ON k.codigo_siaf = l.code WHERE m.timely AND p.budget AND p.certified GROUP BY 1
), m AS (SELECT y, e, s, c, bool_or(timely) AS timely FROM moves GROUP BY ALL),
p AS (SELECT y, e, s, bool_or(budget) AS budget, bool_or(budget AND certified) AS certified FROM phases GROUP BY ALL)
SELECT y AS ano_eje,
       CASE WHEN m.timely IS NULL THEN 'no movement' WHEN NOT m.timely THEN 'late' WHEN p.budget IS NULL THEN 'no phase'
            WHEN NOT p.budget THEN 'source' WHEN NOT p.certified THEN 'certificate' WHEN made.n = 1 THEN 'once' ELSE 'repeated' END AS outcome,
       CAST(COUNT(*) AS BIGINT) AS lines, CAST(SUM(monto) AS DECIMAL(29, 2)) AS monto, CAST(COALESCE(SUM(made.n), 0) AS BIGINT) AS mart_rows,
       CAST(SUM(monto * made.n) AS DECIMAL(29, 2)) AS mart_monto
FROM lines LEFT JOIN m USING (y, e, s, c) LEFT JOIN p USING (y, e, s) LEFT JOIN made USING (id)
GROUP BY ALL
