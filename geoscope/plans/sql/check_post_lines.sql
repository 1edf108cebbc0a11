-- Validation summary of the raw feed.
WITH s AS (SELECT value, string_split(value, chr(9)) AS f FROM post_lines),
p AS (
  SELECT value, len(f)::INTEGER AS n_fields,
         CASE WHEN regexp_full_match(regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END AS utc_time,
         f[2] AS country_name, f[3] AS country_code, f[4] AS place_type, f[5] AS place_name,
         f[6] AS language, f[7] AS username, f[8] AS user_screen_name,
         CASE WHEN regexp_full_match(regexp_replace(f[9], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(f[9], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END AS timezone_offset,
         CASE WHEN regexp_full_match(regexp_replace(f[10], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(f[10], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END AS number_of_friends,
         f[11] AS tweet_text,
         CASE WHEN regexp_full_match(regexp_replace(f[12], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(f[12], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS latitude,
         CASE WHEN regexp_full_match(regexp_replace(f[13], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(f[13], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS longitude
  FROM s),
v AS (
  SELECT *,
         CASE WHEN n_fields < 13 THEN 'short'
              WHEN utc_time IS NULL OR timezone_offset IS NULL OR number_of_friends IS NULL
                   OR latitude IS NULL OR longitude IS NULL THEN 'bad_number' END AS reason,
         CASE WHEN n_fields < 13 THEN NULL
              WHEN utc_time IS NULL THEN 'utc_time'
              WHEN timezone_offset IS NULL THEN 'timezone_offset'
              WHEN number_of_friends IS NULL THEN 'number_of_friends'
              WHEN latitude IS NULL THEN 'latitude'
              WHEN longitude IS NULL THEN 'longitude' END AS field
  FROM p)
SELECT count(*)::BIGINT AS n_lines,
       count(*) FILTER (WHERE reason IS NULL)::BIGINT AS n_good,
       count(*) FILTER (WHERE reason = 'short')::BIGINT AS n_short,
       count(*) FILTER (WHERE reason = 'bad_number')::BIGINT AS n_bad_number
FROM v
