-- Every entry of the well-formed landing files.
WITH envelopes AS (
    SELECT source_file, envelope_position, unnest(envelope)
    FROM (SELECT source_file, unnest(listed) AS envelope,
                 generate_subscripts(listed, 1) AS envelope_position
          FROM {{parsed_files}}))
FROM {{typed_entries}}
