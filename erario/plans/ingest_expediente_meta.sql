-- Staging rows of expediente_meta: every four-digit year, mapped columns, null tokens as null.
SELECT
    CASE WHEN ANO_EJE IN ('', 'None', '\N') THEN NULL ELSE ANO_EJE END AS ano_eje,
    CASE WHEN SEC_EJEC IN ('', 'None', '\N') THEN NULL ELSE SEC_EJEC END AS sec_ejec,
    CASE WHEN EXPEDIENTE IN ('', 'None', '\N') THEN NULL ELSE EXPEDIENTE END AS expediente,
    CASE WHEN CICLO IN ('', 'None', '\N') THEN NULL ELSE CICLO END AS ciclo,
    CASE WHEN FASE IN ('', 'None', '\N') THEN NULL ELSE FASE END AS fase,
    CASE WHEN SECUENCIA IN ('', 'None', '\N') THEN NULL ELSE SECUENCIA END AS secuencia,
    CASE WHEN CORRELATIV IN ('', 'None', '\N') THEN NULL ELSE CORRELATIV END AS correlativo,
    CASE WHEN CATEG_GAST IN ('', 'None', '\N') THEN NULL ELSE CATEG_GAST END AS categ_gasto,
    CASE WHEN GRUPO_GAST IN ('', 'None', '\N') THEN NULL ELSE GRUPO_GAST END AS grupo_gasto,
    CASE WHEN MODALIDAD_ IN ('', 'None', '\N') THEN NULL ELSE MODALIDAD_ END AS modalidad_gasto,
    CASE WHEN ELEMENTO_G IN ('', 'None', '\N') THEN NULL ELSE ELEMENTO_G END AS elemento_gasto,
    CASE WHEN SEC_FUNC IN ('', 'None', '\N') THEN NULL ELSE SEC_FUNC END AS sec_func,
    CAST(MONTO AS DECIMAL(19, 2)) AS monto,
    CAST(MONTO_SALD AS DECIMAL(19, 2)) AS monto_saldo,
    CAST(MONTO_NACI AS DECIMAL(19, 2)) AS monto_nacional,
    CASE WHEN IND_PROCES IN ('', 'None', '\N') THEN NULL ELSE IND_PROCES END AS ind_proceso,
    CASE WHEN EDICION IN ('', 'None', '\N') THEN NULL ELSE EDICION END AS edicion,
    CASE WHEN ESTADO IN ('', 'None', '\N') THEN NULL ELSE ESTADO END AS estado,
    CASE WHEN ESTADO_ENV IN ('', 'None', '\N') THEN NULL ELSE ESTADO_ENV END AS estado_envio,
    CASE WHEN ARCHIVO IN ('', 'None', '\N') THEN NULL ELSE ARCHIVO END AS archivo,
    CASE WHEN ID_CLASIFI IN ('', 'None', '\N') THEN NULL ELSE ID_CLASIFI END AS id_clasificador,
    CAST(NULL AS VARCHAR) AS sys_cod_clasif,
    CAST(NULL AS VARCHAR) AS sys_id_clasificador
FROM expediente_meta
WHERE regexp_full_match(ANO_EJE, '[0-9]{4}')
