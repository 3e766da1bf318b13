SELECT * FROM added_facts
