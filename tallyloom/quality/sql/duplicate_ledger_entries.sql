SELECT name AS entry_id, min(name) OVER alike AS duplicate_of,
       item_code, warehouse, posting_date, voucher_no, actual_qty
FROM live_entries
WINDOW alike AS (PARTITION BY item_code, warehouse, posting_date, posting_time, voucher_type, voucher_no, batch_no,
                              actual_qty, qty_after_transaction)
QUALIFY entry_id <> duplicate_of
