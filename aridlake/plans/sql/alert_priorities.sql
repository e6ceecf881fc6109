SELECT * FROM prio
