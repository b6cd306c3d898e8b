WITH {{spells}}
SELECT * FROM spells
