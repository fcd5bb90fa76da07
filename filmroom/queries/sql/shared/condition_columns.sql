if(isfinite(scores[1]), scores[1]::DOUBLE, NULL) AS no_finding,
if(isfinite(scores[2]), scores[2]::DOUBLE, NULL) AS enlarged_cardiomediastinum,
if(isfinite(scores[3]), scores[3]::DOUBLE, NULL) AS cardiomegaly,
if(isfinite(scores[4]), scores[4]::DOUBLE, NULL) AS lung_opacity,
if(isfinite(scores[5]), scores[5]::DOUBLE, NULL) AS pneumonia,
if(isfinite(scores[6]), scores[6]::DOUBLE, NULL) AS pleural_effusion,
if(isfinite(scores[7]), scores[7]::DOUBLE, NULL) AS pleural_other,
if(isfinite(scores[8]), scores[8]::DOUBLE, NULL) AS fracture,
if(isfinite(scores[9]), scores[9]::DOUBLE, NULL) AS support_devices
