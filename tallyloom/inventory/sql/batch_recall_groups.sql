WITH RECURSIVE netted AS (
    SELECT voucher_no, batch_no, sum(actual_qty) AS net
    FROM live_entries WHERE batch_no <> '' AND voucher_type = 'Stock Entry' GROUP BY ALL
),
links AS (
    SELECT DISTINCT a.batch_no AS near, b.batch_no AS far
    FROM netted a JOIN netted b ON a.voucher_no = b.voucher_no AND sign(a.net) * sign(b.net) = -1
),
reached(batch_no, other) AS (
    SELECT batch_no, batch_no FROM live_entries WHERE batch_no <> ''
    UNION
    SELECT batch_no, far FROM reached JOIN links ON near = other
)
SELECT batch_no, min(other) AS group_id, count(*) AS group_size
FROM reached
GROUP BY ALL
