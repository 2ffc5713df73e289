SELECT * FROM first_lines WHERE do_domaine = 0
