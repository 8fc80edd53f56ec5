-- Current state of every spending movement.
WITH @current_movements@
SELECT * FROM cur
