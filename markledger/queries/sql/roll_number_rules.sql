-- The patterns for colleges with roll numbers and bracketed credits.
SELECT '^(reg(ister)?|roll) ?\.? ?(no|number)\b' AS id_header,
    '[0-9]{6,}|[0-9]{2}[A-Z]{2,3}[0-9]{3}' AS id_value,
    '([a-z]{2,}[0-9]{3,4}) ?[(\[] ?([0-9.]+) ?[)\]]' AS subject_header,
    'arrear|backlog|repeat|supplementary|re-exam' AS resit_name,
    NULL::VARCHAR AS cgpa_header
