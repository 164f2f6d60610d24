SELECT CNES, FANTASIA, CNES || '-' || regexp_replace(FANTASIA, '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '') AS label
FROM establishment_names
