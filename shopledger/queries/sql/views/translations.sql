SELECT if(raw_name IN $missing, NULL, trim(raw_name, $padding)) AS raw_category,
       if(english_name IN $missing, NULL, trim(english_name, $padding)) AS english
FROM category_translation AS names(raw_name, english_name)
