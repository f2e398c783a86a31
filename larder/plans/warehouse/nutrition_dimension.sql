-- NUT- rows with serving size and thirteen nutrients; repeats and orphans kept.
SELECT 'NUT-' || product_ref AS nutrition_id, source, serving_size,
       CASE WHEN isnan(calories) THEN NULL ELSE calories END AS calories,
       CASE WHEN isnan(fat_g) THEN NULL ELSE fat_g END AS fat_g,
       CASE WHEN isnan(saturated_fat_g) THEN NULL ELSE saturated_fat_g END AS saturated_fat_g,
       CASE WHEN isnan(trans_fat_g) THEN NULL ELSE trans_fat_g END AS trans_fat_g,
       CASE WHEN isnan(cholesterol_mg) THEN NULL ELSE cholesterol_mg END AS cholesterol_mg,
       CASE WHEN isnan(sodium_mg) THEN NULL ELSE sodium_mg END AS sodium_mg,
       CASE WHEN isnan(potassium_mg) THEN NULL ELSE potassium_mg END AS potassium_mg,
       CASE WHEN isnan(carbohydrate_g) THEN NULL ELSE carbohydrate_g END AS carbohydrate_g,
       CASE WHEN isnan(fibre_g) THEN NULL ELSE fibre_g END AS fibre_g,
       CASE WHEN isnan(sugars_g) THEN NULL ELSE sugars_g END AS sugars_g,
       CASE WHEN isnan(protein_g) THEN NULL ELSE protein_g END AS protein_g,
       CASE WHEN isnan(calcium_mg) THEN NULL ELSE calcium_mg END AS calcium_mg,
       CASE WHEN isnan(iron_mg) THEN NULL ELSE iron_mg END AS iron_mg
FROM nutrition_facts
