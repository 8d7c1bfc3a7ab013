-- Ledger entries that are not cancelled.
SELECT *, year(posting_date) BETWEEN 2020 AND 2030 AS in_calendar
FROM stock_ledger_entry
WHERE is_cancelled <> 'Yes'
