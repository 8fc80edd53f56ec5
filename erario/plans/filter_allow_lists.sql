-- Certificate headers with type '2', state 'A' and year 2023 or 2024 (raw values).
SELECT * FROM certificado
WHERE TIPO_CERTI IN ('2') AND ESTADO_REG IN ('A') AND ANO_EJE IN ('2023', '2024')
