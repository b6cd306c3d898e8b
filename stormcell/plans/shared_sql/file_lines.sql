regexp_split_to_array(array_to_string([
        CASE WHEN code BETWEEN 128 AND 159
            THEN '€?‚ƒ„…†‡ˆ‰Š‹Œ?Ž??‘’“”•–—˜™š›œ?žŸ'[code - 127] -- Windows-1252 bytes 0x80 to 0x9F
            ELSE chr(code) END
        FOR code IN [('0x' || pair)::INTEGER FOR pair IN regexp_extract_all(hex(content), '..')]
    ], ''), '\r?\n')
