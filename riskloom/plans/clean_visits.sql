-- uses: cleaned_visits
SELECT * EXCLUDE (delivery) FROM cleaned_visits WHERE delivery = 'cells'
