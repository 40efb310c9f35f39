SELECT
    water_data_id, 'water_samples' AS measurement, date_trunc('millisecond', sent_at) AS point_time,
    max(value) FILTER (reading = 'ph') AS ph,
    max(value) FILTER (reading = 'hardness') AS hardness,
    max(value) FILTER (reading = 'solids') AS solids,
    max(value) FILTER (reading = 'chloramines') AS chloramines,
    max(value) FILTER (reading = 'sulfate') AS sulfate,
    max(value) FILTER (reading = 'conductivity') AS conductivity,
    max(value) FILTER (reading = 'organic_carbon') AS organic_carbon,
    max(value) FILTER (reading = 'trihalomethanes') AS trihalomethanes,
    max(value) FILTER (reading = 'turbidity') AS turbidity,
    max(value) FILTER (reading = 'potability') AS potability
FROM {{numeric_readings}}
GROUP BY ALL
