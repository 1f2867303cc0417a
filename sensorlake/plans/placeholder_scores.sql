-- Deterministic stand-in scores: u(a) = ((offset * a + partition * 7919) mod 10007) / 10007.
SELECT row_id,
       CAST(("offset" * 3571 + partition * 7919) % 10007 AS DOUBLE) / 10007 AS status_prediction,
       CAST(("offset" * 6151 + partition * 7919) % 10007 AS DOUBLE) / 10007 AS anomaly_prediction,
       humidity + CAST(("offset" * 7331 + partition * 7919) % 10007 AS DOUBLE) / 10007 * 5 - 2.5 AS humidity_prediction,
       'placeholder' AS score_source
FROM {{parsed_messages}}
