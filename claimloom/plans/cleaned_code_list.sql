SELECT DISTINCT upper(trim(translate(diag_code, '.-', ''), ' ')) AS code, aml_group
FROM diag_code_list
