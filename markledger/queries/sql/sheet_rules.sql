-- The default patterns by which sheets are recognised.
SELECT '^reg(ister)? ?\.? ?(no|number)\b' AS id_header,
    '[0-9]{6,}' AS id_value,
    '([a-z]{2,}[0-9]{3,4}) ?\( ?([0-9.]+) ?\)' AS subject_header,
    'arrear|backlog|repeat|supplementary' AS resit_name,
    NULL::VARCHAR AS cgpa_header
