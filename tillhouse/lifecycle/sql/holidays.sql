-- The days on which stores and carriers are closed.
SELECT unnest(['2024-01-01', '2024-05-01', '2024-12-25', '2025-01-01', '2025-05-01', '2025-12-25'])::DATE AS holiday
