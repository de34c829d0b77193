-- uses: encoded_features
SELECT * EXCLUDE (fitting) FROM encoded_features WHERE fitting = 'once'
