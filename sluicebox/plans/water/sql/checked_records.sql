SELECT
    concat_ws('-', topic, partition_no, record_offset) AS water_data_id, sent_at, payload,
    try(decode(payload)) AS text,
    CASE
        WHEN payload IS NULL OR octet_length(payload) = 0 THEN 'no_payload'
        WHEN text IS NULL THEN 'bad_encoding'
        WHEN try(json_type(text)) IS DISTINCT FROM 'OBJECT' THEN 'not_json_object'
    END AS reason
FROM (SELECT DISTINCT * FROM water_topic)
