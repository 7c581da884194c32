-- uses: export_rows
SELECT file_id, line_no, region, ts, load_mw FROM export_rows
