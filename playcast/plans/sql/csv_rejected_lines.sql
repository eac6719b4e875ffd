-- The export lines that are quarantined.
-- uses: export_lines
SELECT file_name, line_text, status AS reason FROM export_lines WHERE status NOT IN ('skipped', 'accepted')
