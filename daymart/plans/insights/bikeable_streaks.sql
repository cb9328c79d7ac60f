WITH verdicts AS (SELECT location_name, valid_date, answer FROM $bike_verdicts),
starts AS (FROM verdicts EXCEPT SELECT location_name, valid_date + 1, answer FROM verdicts),
ends AS (FROM verdicts EXCEPT SELECT location_name, valid_date - 1, answer FROM verdicts)
SELECT
    starts.location_name, starts.valid_date AS start_date, ends.valid_date AS end_date,
    starts.answer, end_date - start_date + 1 AS streak_days,
    row_number() OVER (
        PARTITION BY starts.location_name, starts.answer ORDER BY streak_days DESC, start_date
    ) = 1 AS is_longest
FROM starts
ASOF JOIN ends ON ends.location_name = starts.location_name AND starts.valid_date <= ends.valid_date
