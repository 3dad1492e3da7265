-- The feature table with each row's split.
-- uses: ride_features
SELECT *,
    CASE WHEN ts < TIMESTAMPTZ '2026-02-01 00:00:00+00' THEN 'train'
        WHEN ts < TIMESTAMPTZ '2026-03-01 00:00:00+00' THEN 'validation'
        ELSE 'test' END AS split
FROM ride_features
