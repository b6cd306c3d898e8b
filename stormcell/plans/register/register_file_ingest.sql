WITH {{register_records}}
SELECT * FROM register_records
