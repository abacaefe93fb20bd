-- The stamp in the name of source_file, or null.
try_strptime(
    regexp_extract(source_file, '(?:^|/)matches_data_(\d{8}_\d{6})\.json$', 1), '%Y%m%d_%H%M%S')
