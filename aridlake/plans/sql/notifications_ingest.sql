SELECT station_code, notif_date, precip_mm, type_precip, severity_index, alert_msg, issued_at,
       n_notifications FROM notif
