-- The name team without differences of case, spacing or accent encoding.
trim(regexp_replace(lower(nfc_normalize(team)), ' +', ' ', 'g'), ' ')
