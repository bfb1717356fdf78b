-- Tickets with a position on the state plane.
SELECT *, x_coordinate_state_plane AS x, y_coordinate_state_plane AS y FROM ${tickets} WHERE x > 0 AND y > 0
