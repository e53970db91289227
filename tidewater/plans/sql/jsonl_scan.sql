-- Export lines with one trailing carriage return removed.
SELECT file_name, line_no,
       CASE WHEN suffix(value, chr(13)) THEN value[1:length(value) - 1] ELSE value END AS value
FROM beacon_lines
