SELECT * FROM prio WHERE priorite = 'URGENT'
