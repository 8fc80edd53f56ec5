-- Certificate phases whose source and area fields are present in the raw data.
SELECT * FROM certificado_fase WHERE FUENTE_FIN IS NOT NULL AND SEC_AREA IS NOT NULL
