CASE WHEN regexp_full_match(data_utc, '\d{4}/\d\d/\d\d') AND regexp_matches(hora_utc, '^([01]\d|2[0-3])')
            THEN try_strptime(data_utc || ' ' || hora_utc[:2], '%Y/%m/%d %H') END AS hora,
        CASE WHEN regexp_full_match(chuva_mm_raw, ' *-?(\d+[.,]?\d*|[.,]\d+) *')
            THEN replace(trim(chuva_mm_raw), ',', '.')::DOUBLE END AS measured_mm
