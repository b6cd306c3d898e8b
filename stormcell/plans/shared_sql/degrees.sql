[
        CASE WHEN regexp_full_match(text, ' *-?(\d+[.,]?\d*|[.,]\d+) *') THEN replace(trim(text), ',', '.')::DOUBLE END
        FOR text IN [latitude, longitude]
    ]
