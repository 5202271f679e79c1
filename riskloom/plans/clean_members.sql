-- uses: cleaned_members
SELECT * EXCLUDE (delivery) FROM cleaned_members WHERE delivery = 'cells'
