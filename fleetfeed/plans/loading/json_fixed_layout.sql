SELECT feed, line_id, standard_line AS out_line,
    '{' || array_to_string(['"' || f || '":"' || value[f] || '"' FOR f IN field_names], ',')
        || '}' AS plain_line,
    standard_line = plain_line AS plain_is_safe, standard_line != raw_line AS changed
FROM records
