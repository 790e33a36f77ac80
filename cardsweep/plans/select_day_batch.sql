-- Records of the 2021-03-01 import file (the greatest header id of that date).
WITH f AS (
    SELECT max(header_id) AS header_id FROM import_headers WHERE CAST(work_of_date AS DATE) = DATE '2021-03-01'
)
SELECT p.* FROM profile_records p JOIN f ON p.header_id = f.header_id
