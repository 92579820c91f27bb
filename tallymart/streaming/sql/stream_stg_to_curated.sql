SELECT * FROM rebuilt_facts
