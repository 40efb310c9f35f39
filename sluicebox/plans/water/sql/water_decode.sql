WITH objects AS MATERIALIZED (SELECT * FROM {{checked_records}} WHERE reason IS NULL)
SELECT
    water_data_id, sent_at,
    try(text ->> 'ph') AS ph,
    try(text ->> 'Hardness') AS hardness,
    try(text ->> 'Solids') AS solids,
    try(text ->> 'Chloramines') AS chloramines,
    try(text ->> 'Sulfate') AS sulfate,
    try(text ->> 'Conductivity') AS conductivity,
    try(text ->> 'Organic_carbon') AS organic_carbon,
    try(text ->> 'Trihalomethanes') AS trihalomethanes,
    try(text ->> 'Turbidity') AS turbidity,
    try(text ->> 'Potability') AS potability
FROM objects
