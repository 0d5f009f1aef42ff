-- Race times in microseconds. Gaps are padded to H:M:S, so that one pattern reads all.
WITH padded AS (
    SELECT row_no,
           CASE WHEN NOT contains(race_time, '+') THEN race_time
                WHEN contains(race_time, ':') THEN '0:' || replace(race_time, '+', '')
                ELSE '0:0:' || replace(race_time, '+', '') END AS written
    FROM race_results
), parts AS (
    SELECT row_no,
           regexp_extract(written, '^ *(\d{1,6}) *: *(\d{1,6}) *: *(\d{1,6})(?:\.(\d+))? *$', ['h', 'm', 's', 'f']) AS p
    FROM padded
), timed AS (
    SELECT row_no,
           (try_cast(p.h AS BIGINT) * 3600 + try_cast(p.m AS BIGINT) * 60 + try_cast(p.s AS BIGINT)) * 1000000
               + (rpad(coalesce(p.f, ''), 7, '0')::BIGINT + 5) // 10 AS micros
    FROM parts
)
SELECT row_no, micros,
       if(micros >= 3600000000, printf('%02d:', micros // 3600000000), '')
           || printf('%02d:%02d.%03d', micros // 60000000 % 60, micros // 1000000 % 60, micros // 1000 % 1000)
               AS formatted
FROM timed
