-- uses: cleaned_transactions
SELECT * EXCLUDE (delivery) FROM cleaned_transactions WHERE delivery = 'cells'
