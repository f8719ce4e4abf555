-- uses: labelled
SELECT * FROM labelled
