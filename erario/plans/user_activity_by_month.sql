-- Movements created and modified per operator and month.
WITH rows_ AS (SELECT DISTINCT * FROM expediente_secuencia),
created AS (
    SELECT USUARIO_IN AS usuario, strftime(FECHA_ING, '%Y-%m') AS month, COUNT(*) AS created
    FROM rows_ WHERE USUARIO_IN IS NOT NULL AND USUARIO_IN NOT IN ('', 'None', '\N')
      AND FECHA_ING IS NOT NULL
    GROUP BY 1, 2
), modified AS (
    SELECT USUARIO_MO AS usuario, strftime(FECHA_MOD, '%Y-%m') AS month, COUNT(*) AS modified
    FROM rows_ WHERE USUARIO_MO IS NOT NULL AND USUARIO_MO NOT IN ('', 'None', '\N')
      AND FECHA_MOD IS NOT NULL
    GROUP BY 1, 2
)
SELECT usuario, month, CAST(COALESCE(created, 0) AS BIGINT) AS created,
       CAST(COALESCE(modified, 0) AS BIGINT) AS modified
FROM created FULL OUTER JOIN modified USING (usuario, month)
