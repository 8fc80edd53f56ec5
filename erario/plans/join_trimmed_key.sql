-- Certificate phases matched to active sources on the space-trimmed source code.
SELECT p.CERTIFICAD, p.SECUENCIA, p.FUENTE_FIN, f.siaf_codigo, f.desc_fuente
FROM certificado_fase p
JOIN fuente f ON f.siaf_codigo = trim(p.FUENTE_FIN, ' ')
WHERE f.esta_fuente = '1' AND f.id_fuente < 6
