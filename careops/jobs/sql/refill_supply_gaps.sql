-- The stock of each participant and drug class, carried from one day with fills to the next.
WITH RECURSIVE fill_days AS (
    SELECT participant_id, drug_class, day, count(*) AS fills, sum(days_supply)::BIGINT AS supply,
        row_number() OVER pair AS step, lead(day, 1, DATE '2024-02-01') OVER pair - day AS days
    FROM (
        SELECT upper(trim(participant_id, ' ')) AS participant_id, upper(trim(drug_class, ' ')) AS drug_class,
            last_refill_date::DATE AS day, days_supply
        FROM raw_medication m
        WHERE medication_id || m.participant_id IS NOT NULL AND last_refill_date < TIMESTAMP '2024-02-01'
        QUALIFY row_number() OVER (PARTITION BY upper(trim(medication_id, ' ')), day
            ORDER BY _loaded_at DESC, _source_file DESC, medication_id DESC) = 1
    )
    WHERE drug_class <> '' AND days_supply > 0
    GROUP BY participant_id, drug_class, day
    WINDOW pair AS (PARTITION BY participant_id, drug_class ORDER BY day)
), stocks AS (
    SELECT *, supply AS stock FROM fill_days WHERE step = 1
    UNION ALL
    SELECT later.*, greatest(stocks.stock - stocks.days, 0) + later.supply
    FROM stocks JOIN fill_days later USING (participant_id, drug_class)
    WHERE later.step = stocks.step + 1
)
SELECT participant_id, drug_class, sum(fills)::BIGINT AS fills, min(day) AS first_fill_date,
    sum(least(stock, days))::BIGINT AS covered_days, covered_days / sum(days) AS coverage_rate,
    greatest(max(days - stock), 0) AS longest_gap_days, greatest(arg_max(stock - days, step), 0) AS supply_left_days
FROM stocks
GROUP BY participant_id, drug_class
