-- Certificate phases above 1000.00 whose description contains URGENTE.
SELECT * FROM certificado_fase WHERE MONTO_NACI > 1000.00 AND contains(GLOSA, 'URGENTE')
