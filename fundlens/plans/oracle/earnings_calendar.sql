SELECT response_id, requested_at, symbol AS underlying, seq::INTEGER AS seq,
  TRY_CAST(body::JSON->'earningsCalendar'->seq->>'date' AS DATE) AS earnings_date
FROM (SELECT *, unnest(range(CAST(json_array_length(body::JSON->'earningsCalendar') AS BIGINT))) AS seq
      FROM earnings_responses WHERE status = 200 AND body IS NOT NULL AND json_valid(body)
        AND json_type(body::JSON->'earningsCalendar') = 'ARRAY')
