WITH posted AS (
    SELECT lower(trim(entry_type, ' ')) AS kind, amount FROM journal_entries WHERE is_posted
),
sums AS (
    SELECT coalesce(sum(amount) FILTER (WHERE kind = 'debit'), 0)::DECIMAL(24,2) AS total_debits,
           coalesce(sum(amount) FILTER (WHERE kind = 'credit'), 0)::DECIMAL(24,2) AS total_credits
    FROM posted
)
SELECT total_debits, total_credits, (total_debits - total_credits)::DECIMAL(24,2) AS difference
FROM sums WHERE abs(total_debits - total_credits) > 0.01
