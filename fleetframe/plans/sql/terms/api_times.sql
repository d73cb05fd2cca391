-- The readable times of inspections, in UTC and cut to milliseconds.
SELECT DISTINCT
    text AS written,
    try_cast(
        regexp_replace(text, '^(\d{4})-?(\d\d)-?(\d\d)T(\d\d):?(\d\d):?(\d\d\.\d{1,3})\d*', '\1-\2-\3 \4:\5:\6')
        AS TIMESTAMPTZ
    ) AT TIME ZONE 'UTC' AS instant
FROM document_values
WHERE place IN ('inspection.Created', 'state.StartedAt', 'state.FinishedAt')
    AND text SIMILAR TO '(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d|\d{8}T\d{6})\.\d{1,9}(Z|[+-]\d\d:?\d\d)'
    AND instant IS NOT NULL
