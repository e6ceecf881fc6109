SELECT station_code, notif_date, id_alerte, severity_index, niveau_urgence, code_couleur FROM sdalert
