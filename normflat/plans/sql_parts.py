"""SQL fragments shared by the DuckDB statements that restate the intake rules."""

# An integer field with optional sign and surrounding ASCII white space, for DuckDB's regex engine.
INT_FIELD_RE = r"^[ \t\n\r\x0b\x0c\x1c-\x1f]*([+-]?[0-9]+)[ \t\n\r\x0b\x0c\x1c-\x1f]*$"

# The characters Python's str.strip() removes: Unicode white space and U+001C to U+001F.
STRIP_CHARS_SQL = " || ".join(f"chr({c})" for c in [
    9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 133, 160, 5760, *range(8192, 8203), 8232, 8233, 8239, 8287, 12288])

# Day-first text dates: a one-digit day may carry one leading space; four year digits, year 1 or later.
DATE_TEXT_SQL = ("CASE WHEN regexp_full_match(r.foundation, '( ?[0-9]|[0-9]{2})/[0-9]{1,2}/[0-9]{4}') "
                  "AND NOT suffix(r.foundation, '/0000') "
                  "THEN CAST(try_strptime(trim(r.foundation), '%d/%m/%Y') AS DATE) END")
