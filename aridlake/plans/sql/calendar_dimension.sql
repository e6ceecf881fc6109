SELECT (row_number() OVER (ORDER BY d))::INTEGER AS id_temps, d AS date_complete,
  year(d)::SMALLINT AS annee, month(d)::SMALLINT AS mois, day(d)::SMALLINT AS jour,
  quarter(d)::SMALLINT AS trimestre, weekofyear(d)::SMALLINT AS semaine_annee,
  dayname(d) AS jour_semaine, isodow(d) >= 6 AS est_weekend,
  CASE WHEN month(d) IN (12, 1, 2) THEN 'Hiver' WHEN month(d) IN (3, 4, 5) THEN 'Printemps'
       WHEN month(d) IN (6, 7, 8) THEN 'Eté' ELSE 'Automne' END AS saison
FROM (SELECT unnest(generate_series((SELECT d0 FROM span), (SELECT d1 FROM span), INTERVAL 1 DAY))::DATE AS d)
