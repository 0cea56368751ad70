SELECT feed, src_file, count(*) AS n_lines, true AS identical FROM raw_lines GROUP BY ALL
