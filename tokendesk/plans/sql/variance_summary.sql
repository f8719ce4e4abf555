-- uses: fpna_summary
SELECT * FROM fpna_summary
