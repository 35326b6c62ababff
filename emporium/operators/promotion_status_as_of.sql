-- Promotion status restated at 2025-12-31: active when it ends after that date.
SELECT promo_id, start_date, end_date,
       CASE WHEN end_date > DATE '2025-12-31' THEN 'active' ELSE 'expired' END AS status_as_of
FROM promotions
