SELECT subject_id, date, bmi, {{shared/bmi_band}} AS bmi_band, muscle_mass_lb,
    weight_lb * (body_fat_pct / 100) AS fat_mass_lb, muscle_mass_lb + fat_mass_lb AS stacked_mass_lb
FROM body_composition
