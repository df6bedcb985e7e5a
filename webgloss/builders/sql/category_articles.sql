SELECT wiki, category, title FROM extract_category_members WHERE ns = 0
