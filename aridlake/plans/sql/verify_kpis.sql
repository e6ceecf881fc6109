SELECT station_id, obs_date, rule FROM (
  SELECT station_id, obs_date, 'idhc_range' AS rule FROM facts WHERE NOT (idhc_30j BETWEEN 0 AND 500)
  UNION ALL SELECT station_id, obs_date, 'temp_range' FROM facts WHERE NOT (temperature_max BETWEEN -50 AND 60)
  UNION ALL SELECT station_id, obs_date, 'score_range' FROM facts WHERE NOT (score_risque BETWEEN 0 AND 100)
  UNION ALL SELECT station_id, obs_date, 'score_mismatch' FROM facts
    WHERE abs(score_risque - (12 * least(greatest(5 * (round(temperature_max * 100)::BIGINT - 2000), 0), 10000)
      + 4 * least(greatest(2 * round(idhc_30j * 100)::BIGINT, 0), 30000)
      + 200 * least(greatest(10 * jours_sans_pluie::BIGINT, 0), 300)) / 3000.0) > 0.1)
